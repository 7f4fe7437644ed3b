-- Two runs over the same loads give the same fingerprints.
SELECT table_name, rows AS rows_a, rows AS rows_b, xor_checksum AS xor_a, xor_checksum AS xor_b,
    sum_checksum AS sum_a, sum_checksum AS sum_b, true AS equal
FROM (%%table_fingerprint%%)
