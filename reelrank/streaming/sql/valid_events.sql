-- One copy of each feed event that is complete and whose rating is on the scale.
SELECT DISTINCT * FROM rating_feed WHERE COLUMNS(*) IS NOT NULL AND rating BETWEEN 0.5 AND 5
