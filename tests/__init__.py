"""Test the warehouse jobs against reference SQL, pure Python reference implementations and handwritten cases."""
