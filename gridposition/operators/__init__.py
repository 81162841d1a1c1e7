"""Reusable ``DataFrame -> DataFrame`` transformations for the jobs and analyses."""
