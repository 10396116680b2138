"""End-to-end pipelines for the daily check: today's run, catch-up of missed runs and full backfills."""
