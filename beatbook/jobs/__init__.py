"""End-to-end batch jobs that read an input path and write or print the results."""
