-- Training-loop precision with clipping, half-even rounding and epsilon 1e-7.
WITH p AS (@gnb_predict@),
k AS (SELECT coalesce(sum(round_even(greatest(least(label * prediction, 1), 0), 0)), 0) AS tp,
             coalesce(sum(round_even(greatest(least(prediction, 1), 0), 0)), 0) AS pp,
             coalesce(sum(round_even(greatest(least(label, 1), 0), 0)), 0) AS pos FROM p)
SELECT tp / (pp + 1e-7) AS precision FROM k
