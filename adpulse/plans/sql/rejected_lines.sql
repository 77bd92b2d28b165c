-- Raw lines that ingest drops (too few fields) or keeps with non-empty numeric fields that
-- do not parse, with the number of such fields.
WITH judged AS (
  SELECT src_file, line_no,
    coalesce(len(string_split(value, ',')) >= 85 AND length(value) >= 85, false) AS complete,
    string_split(value, ',') AS f
  FROM log_lines
), counted AS (
  SELECT src_file, line_no, complete,
    (CASE WHEN f[2] <> '' AND (CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[3] <> '' AND (CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[4] <> '' AND (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[5] <> '' AND (CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[8] <> '' AND (CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[9] <> '' AND (CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[10] <> '' AND (CASE WHEN regexp_full_match(f[10], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[11] <> '' AND (CASE WHEN regexp_full_match(f[11], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[18] <> '' AND (CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[21] <> '' AND (CASE WHEN regexp_full_match(f[21], '[+-]?[0-9]+') THEN TRY_CAST(f[21] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[22] <> '' AND (CASE WHEN regexp_full_match(f[22], '[+-]?[0-9]+') THEN TRY_CAST(f[22] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[27] <> '' AND (CASE WHEN regexp_full_match(f[27], '[+-]?[0-9]+') THEN TRY_CAST(f[27] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[29] <> '' AND (CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[31] <> '' AND (CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN TRY_CAST(f[31] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[32] <> '' AND (CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN TRY_CAST(f[32] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[33] <> '' AND (CASE WHEN regexp_full_match(f[33], '[+-]?[0-9]+') THEN TRY_CAST(f[33] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[35] <> '' AND (CASE WHEN regexp_full_match(f[35], '[+-]?[0-9]+') THEN TRY_CAST(f[35] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[36] <> '' AND (CASE WHEN regexp_full_match(f[36], '[+-]?[0-9]+') THEN TRY_CAST(f[36] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[37] <> '' AND (CASE WHEN regexp_full_match(f[37], '[+-]?[0-9]+') THEN TRY_CAST(f[37] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[39] <> '' AND (CASE WHEN regexp_full_match(f[39], '[+-]?[0-9]+') THEN TRY_CAST(f[39] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[40] <> '' AND (CASE WHEN regexp_full_match(f[40], '[+-]?[0-9]+') THEN TRY_CAST(f[40] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[41] <> '' AND (CASE WHEN regexp_full_match(f[41], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[42] <> '' AND (CASE WHEN regexp_full_match(f[42], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[43] <> '' AND (CASE WHEN regexp_full_match(f[43], '[+-]?[0-9]+') THEN TRY_CAST(f[43] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[45] <> '' AND (CASE WHEN regexp_full_match(f[45], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[46] <> '' AND (CASE WHEN regexp_full_match(f[46], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[58] <> '' AND (CASE WHEN regexp_full_match(f[58], '[+-]?[0-9]+') THEN TRY_CAST(f[58] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[59] <> '' AND (CASE WHEN regexp_full_match(f[59], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[60] <> '' AND (CASE WHEN regexp_full_match(f[60], '[+-]?[0-9]+') THEN TRY_CAST(f[60] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[61] <> '' AND (CASE WHEN regexp_full_match(f[61], '[+-]?[0-9]+') THEN TRY_CAST(f[61] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[74] <> '' AND (CASE WHEN regexp_full_match(f[74], '[+-]?[0-9]+') THEN TRY_CAST(f[74] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[75] <> '' AND (CASE WHEN regexp_full_match(f[75], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[75], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[76] <> '' AND (CASE WHEN regexp_full_match(f[76], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[77] <> '' AND (CASE WHEN regexp_full_match(f[77], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[77], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[78] <> '' AND (CASE WHEN regexp_full_match(f[78], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[78], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[79] <> '' AND (CASE WHEN regexp_full_match(f[79], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(f[79], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) +
    (CASE WHEN f[85] <> '' AND (CASE WHEN regexp_full_match(f[85], '[+-]?[0-9]+') THEN TRY_CAST(f[85] AS INTEGER) END) IS NULL THEN 1 ELSE 0 END) AS bad
  FROM judged
)
SELECT src_file, line_no,
  CASE WHEN NOT complete THEN 'too_few_fields' WHEN bad > 0 THEN 'bad_number' END AS reason,
  CAST(CASE WHEN NOT complete THEN 0 ELSE bad END AS INTEGER) AS bad_fields
FROM counted
WHERE NOT complete OR bad > 0
