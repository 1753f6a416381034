-- The links of each handle, and the linked pairs among its neighbours.
WITH nodes AS (SELECT DISTINCT handle FROM real_profiles),
edges AS (
    SELECT author, mentioned FROM mention_edges JOIN nodes ON handle = author WHERE has_profile
),
links AS (SELECT author AS a, mentioned AS b FROM edges UNION SELECT mentioned, author FROM edges),
degrees AS (SELECT a AS handle, count(*) AS n FROM links GROUP BY a),
triangles AS (
    SELECT one.a AS handle, count(*) AS n
    FROM links AS one
    JOIN links AS two ON one.a = two.a AND one.b < two.b
    JOIN links AS closing ON closing.a = one.b AND closing.b = two.b
    GROUP BY one.a
)
SELECT
    handle,
    coalesce(degrees.n, 0) AS degree,
    coalesce(triangles.n, 0) AS n_triangles,
    if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1))) AS clustering
FROM nodes
LEFT JOIN degrees USING (handle)
LEFT JOIN triangles USING (handle)
