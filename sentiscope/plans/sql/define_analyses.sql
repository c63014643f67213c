WITH {{analyses}}
SELECT * FROM analysis_table
