-- One row per (place, failed rule) of the location-table checks.
WITH repeats AS (
    SELECT name, lat, lon, count(*) AS n
    FROM places
    WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY name, lat, lon
),
p AS (
    SELECT p.place_id, p.name, p.lat, p.lon, r.n
    FROM places p LEFT JOIN repeats r ON p.name = r.name AND p.lat = r.lat AND p.lon = r.lon
)
SELECT place_id, 'null_name' AS rule FROM p WHERE name IS NULL
UNION ALL SELECT place_id, 'blank_name' FROM p WHERE regexp_full_match(name, '[ \t\n\f\r\x0B]*')
UNION ALL SELECT place_id, 'padded_name' FROM p WHERE regexp_matches(name, '^[ \t\n\f\r\x0B]|[ \t\n\f\r\x0B]$')
UNION ALL SELECT place_id, 'null_coordinate' FROM p WHERE lat IS NULL OR lon IS NULL
UNION ALL SELECT place_id, 'latitude_range' FROM p WHERE abs(lat) > 90
UNION ALL SELECT place_id, 'longitude_range' FROM p WHERE abs(lon) > 180
UNION ALL SELECT place_id, 'repeated_location' FROM p WHERE n >= 2
