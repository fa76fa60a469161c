-- The tag row with the highest id for each name.
SELECT tag_id, tag_name FROM tag_catalog t
WHERE tag_id = (SELECT max(tag_id) FROM tag_catalog u WHERE u.tag_name = t.tag_name)
