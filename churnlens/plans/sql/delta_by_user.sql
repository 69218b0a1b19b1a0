-- Sum of the install-to-subscription gaps per training user; 0 without dates.
SELECT id, CAST(coalesce(sum(months), 0) AS BIGINT) AS delta_date FROM (@install_to_subscribe_months@) GROUP BY id
