WITH names AS (
    SELECT DISTINCT name_key AS name FROM team_name_keys WHERE name_key <> ''
), shortened AS (
    SELECT name, cut, left(name, cut) || substr(name, cut + 2) AS rest
    FROM (SELECT name, unnest(range(length(name))) AS cut FROM names)
)
SELECT one.name AS name_a, other.name AS name_b
FROM shortened AS one JOIN shortened AS other USING (cut, rest)
WHERE one.name < other.name
UNION
SELECT least(name, rest), greatest(name, rest) FROM shortened WHERE rest IN (FROM names)
