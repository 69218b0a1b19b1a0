-- Training-loop F-measure (F-beta with beta 1).
WITH p AS (@gnb_predict@),
k AS (SELECT coalesce(sum(round_even(greatest(least(label * prediction, 1), 0), 0)), 0) AS tp,
             coalesce(sum(round_even(greatest(least(prediction, 1), 0), 0)), 0) AS pp,
             coalesce(sum(round_even(greatest(least(label, 1), 0), 0)), 0) AS pos FROM p), pr AS (SELECT tp / (pp + 1e-7) AS p, tp / (pos + 1e-7) AS r, pos FROM k)
SELECT CASE WHEN pos = 0 THEN 0.0 ELSE 2 * p * r / (p + r + 1e-7) END AS fmeasure FROM pr
