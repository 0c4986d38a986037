"""Jobs: functions of (spark, base folder) that read the raw tables and compose operators."""
