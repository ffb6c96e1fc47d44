-- uses: series_readings, site_pairs
WITH RECURSIVE wet AS (
    SELECT DISTINCT t::DATE AS call_date, city_id
    FROM series_readings JOIN sites USING (city_name) WHERE precipitation > 0
), reached AS (
    SELECT call_date, city_id, city_id AS member FROM wet
    UNION
    SELECT reached.call_date, reached.city_id, other_id
    FROM reached
    JOIN site_pairs ON site_pairs.city_id = member
    JOIN wet ON wet.city_id = other_id AND wet.call_date = reached.call_date
)
SELECT call_date, city_id, min(member) AS area_id, count(*) AS area_size FROM reached GROUP BY ALL
