"""Machine learning models for prediction, segmentation and recommendation."""
