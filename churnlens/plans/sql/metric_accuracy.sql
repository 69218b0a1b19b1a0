-- Accuracy of the naive Bayes hold-out predictions.
WITH p AS (@gnb_predict@)
SELECT avg(CASE WHEN prediction = label THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS accuracy, count(*) AS n FROM p
