"""Batch jobs and the DataFrame transforms they share with the streaming jobs."""
