-- Checked ten-minute readings and checked daily rainfall.
SELECT * FROM checked_readings WHERE kind = '10m' OR (kind = 'dly' AND element = 'SRA')
