SELECT * FROM {{daily_metrics}} d
