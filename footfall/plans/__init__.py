"""Multi-step jobs that read and write stored tables: loads, models, reports and exports."""
