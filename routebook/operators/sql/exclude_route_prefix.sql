-- The prefix is the Cyrillic capital letter, U+041A.
SELECT * FROM routes WHERE route_short_name IS NULL OR route_short_name NOT LIKE 'К%'
