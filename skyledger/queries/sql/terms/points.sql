-- The point store, with times in UTC.
SELECT measurement, field, make_timestamp(epoch_us(ts)) AS ts, value FROM stored_points
