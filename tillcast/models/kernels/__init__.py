"""The numerical steps that run inside a task, on the rows of one series."""
