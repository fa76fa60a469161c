-- Shipping rows with a normalised container code.
SELECT container, year, month FROM (
    SELECT upper(regexp_replace(container_number, '[ \t\n\r\f\v]+', '', 'g')) AS container, year, month FROM export_nw
) WHERE container IS NOT NULL AND container <> ''
