"""Follow-up analyses for the daily reports: alert root causes and gaps in report coverage."""
