SELECT * FROM {{event_staging}} s
