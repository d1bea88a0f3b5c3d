"""Column expressions shared by the jobs: text cleanup, service times, weekdays."""
