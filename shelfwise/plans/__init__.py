"""Whole jobs: operators composed over the job grid, stage tables, exports and restartable runs."""
