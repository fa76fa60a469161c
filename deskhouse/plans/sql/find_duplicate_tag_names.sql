-- Tag names under more than one id.
SELECT tag_name, count(*) AS count FROM tag_catalog WHERE tag_name IS NOT NULL GROUP BY tag_name HAVING count(*) > 1
