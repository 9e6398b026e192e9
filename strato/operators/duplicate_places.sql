-- Places listed more than once with the same name and coordinates (all non-null).
SELECT name, lat, lon, list_sort(list(place_id)) AS ids, count(*) AS "rows"
FROM places
WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY name, lat, lon
HAVING count(*) >= 2
