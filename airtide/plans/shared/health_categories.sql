FROM (VALUES
    ('Good', '-inf'::DOUBLE, 50::DOUBLE),
    ('Moderate', 50, 100),
    ('Unhealthy for Sensitive Groups', 100, 150),
    ('Unhealthy', 150, 200),
    ('Very Unhealthy', 200, 300),
    ('Hazardous', 300, 'inf'::DOUBLE)
) AS bounds(label, above, up_to)
