"""Lightweight statistical models that evaluate the monitored forecast or provide a fallback for it.

Models are fitted on one row per restaurant and day, so each series is bounded by the number of
calendar days. Functions that take ``actuals`` or ``scored`` expect the output of ``daily_actuals``
or ``scored_days`` from ``operators.comparison``.
"""
