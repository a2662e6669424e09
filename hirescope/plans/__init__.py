"""Jobs: functions of (spark, data folder) that build the cleaned table and
answer the analysis questions over it."""
