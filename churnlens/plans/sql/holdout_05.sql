-- Labelled random-forest rows; hold-out when the md5 hash of '0-<id>' maps below 0.05.
SELECT id, CASE WHEN ('0x' || substr(md5('0-' || CAST(id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 < 0.05 THEN 'holdout' ELSE 'train' END AS part, churned FROM (@features_rf@) WHERE churned IS NOT NULL
