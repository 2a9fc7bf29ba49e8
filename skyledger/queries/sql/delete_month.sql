SELECT measurement, field, ts, value FROM points WHERE strftime(ts, '%Y%m') <> '202412'
