"""Per-series model fits (NumPy), run inside grouped Spark tasks.

Each function fits one daily series held by one task; Spark shuffles the
series to tasks and runs them in parallel, so nothing here ever sees more
than one series.
"""
