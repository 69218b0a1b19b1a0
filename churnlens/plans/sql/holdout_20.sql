-- Labelled notebook rows; hold-out when the md5 hash of '42-<id>' maps below 0.2.
SELECT id, CASE WHEN ('0x' || substr(md5('42-' || CAST(id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 < 0.2 THEN 'holdout' ELSE 'train' END AS part, churned FROM (@features_eda@) WHERE churned IS NOT NULL
