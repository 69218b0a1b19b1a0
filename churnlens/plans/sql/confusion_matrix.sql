-- Confusion counts of the naive Bayes hold-out predictions, all four cells.
WITH p AS (@gnb_predict@), cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction))
SELECT cells.label, cells.prediction, count(p.id) AS n
FROM cells LEFT JOIN p ON p.label = cells.label AND p.prediction = cells.prediction GROUP BY 1, 2
