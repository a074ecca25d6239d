"""Multi-step jobs that read and write stored tables. Each is safe to rerun after an interruption."""
