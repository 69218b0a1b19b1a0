-- Hold-out rows per predicted class.
WITH p AS (@gnb_predict@)
SELECT prediction, count(*) AS n FROM p GROUP BY 1
