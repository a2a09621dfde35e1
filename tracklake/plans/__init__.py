"""Batch jobs and analyses, from snapshot ingestion to star schema reports."""
