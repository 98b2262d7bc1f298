-- Accepted telemetry messages as readings.
WITH p AS (
  SELECT msg_partition, msg_offset, msg_ts, value,
       CASE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[1], '[+-]?[0-9]+') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[1] AS BIGINT) END AS unit_id,
       CASE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[2], '[+-]?[0-9]+') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[2] AS BIGINT) END AS time_in_cycles,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[3]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[3], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[3] AS DOUBLE) END AS setting_1,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[4]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[4], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[4] AS DOUBLE) END AS setting_2,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[5]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[5], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[5] AS DOUBLE) END AS setting_3,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[6]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[6], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[6] AS DOUBLE) END AS t2,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[7]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[7], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[7] AS DOUBLE) END AS t24,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[8]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[8], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[8] AS DOUBLE) END AS t30,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[9]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[9], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[9] AS DOUBLE) END AS t50,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[10]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[10], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[10] AS DOUBLE) END AS p2,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[11]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[11], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[11] AS DOUBLE) END AS p15,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[12]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[12], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[12] AS DOUBLE) END AS p30,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[13]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[13], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[13] AS DOUBLE) END AS nf,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[14]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[14], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[14] AS DOUBLE) END AS nc,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[15]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[15], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[15] AS DOUBLE) END AS epr,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[16]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[16], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[16] AS DOUBLE) END AS ps30,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[17]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[17], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[17] AS DOUBLE) END AS phi,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[18]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[18], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[18] AS DOUBLE) END AS nrf,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[19]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[19], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[19] AS DOUBLE) END AS nrc,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[20]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[20], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[20] AS DOUBLE) END AS bpr,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[21]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[21], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[21] AS DOUBLE) END AS farb,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[22]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[22], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[22] AS DOUBLE) END AS htbleed,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[23]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[23], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[23] AS DOUBLE) END AS nf_dmd,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[24]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[24], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[24] AS DOUBLE) END AS pcrfr_dmd,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[25]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[25], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[25] AS DOUBLE) END AS w31,
       CASE WHEN lower(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[26]) = 'nan' THEN 'NaN'::DOUBLE WHEN regexp_full_match(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[26], '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' ')[26] AS DOUBLE) END AS w32
  FROM reading_lines
)
SELECT unit_id, time_in_cycles, setting_1, setting_2, setting_3, t2, t24, t30, t50, p2, p15, p30, nf, nc, epr, ps30, phi, nrf, nrc, bpr, farb, htbleed, nf_dmd, pcrfr_dmd, w31, w32 FROM p WHERE unit_id IS NOT NULL AND time_in_cycles IS NOT NULL
