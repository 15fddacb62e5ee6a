"""End-to-end jobs: landing, cleaning, incremental changes, models and run reports."""
