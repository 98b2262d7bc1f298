-- Inserts, updates and deletes between the target before 2024 and the full target.
WITH RECURSIVE o AS (
  SELECT unit_id, time_in_cycles, action, struct_pack(setting_1 := setting_1::DOUBLE, setting_2 := setting_2::DOUBLE, t24 := t24::DOUBLE, t30 := t30::DOUBLE, t50 := t50::DOUBLE, p30 := p30::DOUBLE, nf := nf::DOUBLE, nc := nc::DOUBLE, ps30 := ps30::DOUBLE, phi := phi::DOUBLE, nrf := nrf::DOUBLE, nrc := nrc::DOUBLE, bpr := bpr::DOUBLE, htbleed := htbleed::DOUBLE, w31 := w31::DOUBLE, w32 := w32::DOUBLE) AS v,
         row_number() OVER (PARTITION BY unit_id, time_in_cycles ORDER BY change_seq) AS rn
  FROM (SELECT DISTINCT * FROM reading_changes ) d
),
s AS (
  SELECT DISTINCT unit_id, time_in_cycles, 0::BIGINT AS rn, false AS present, NULL::STRUCT(setting_1 DOUBLE, setting_2 DOUBLE, t24 DOUBLE, t30 DOUBLE, t50 DOUBLE, p30 DOUBLE, nf DOUBLE, nc DOUBLE, ps30 DOUBLE, phi DOUBLE, nrf DOUBLE, nrc DOUBLE, bpr DOUBLE, htbleed DOUBLE, w31 DOUBLE, w32 DOUBLE) AS v FROM o
  UNION ALL
  SELECT s.unit_id, s.time_in_cycles, o.rn,
         CASE WHEN o.action = 'INSERT' THEN true WHEN o.action = 'DELETE' THEN false ELSE s.present END,
         CASE WHEN o.action = 'INSERT' AND NOT s.present THEN o.v WHEN o.action = 'UPDATE' AND s.present THEN o.v
              WHEN o.action = 'DELETE' THEN NULL ELSE s.v END
  FROM s JOIN o ON o.unit_id = s.unit_id AND o.time_in_cycles = s.time_in_cycles AND o.rn = s.rn + 1
),
ob AS (
  SELECT unit_id, time_in_cycles, action, struct_pack(setting_1 := setting_1::DOUBLE, setting_2 := setting_2::DOUBLE, t24 := t24::DOUBLE, t30 := t30::DOUBLE, t50 := t50::DOUBLE, p30 := p30::DOUBLE, nf := nf::DOUBLE, nc := nc::DOUBLE, ps30 := ps30::DOUBLE, phi := phi::DOUBLE, nrf := nrf::DOUBLE, nrc := nrc::DOUBLE, bpr := bpr::DOUBLE, htbleed := htbleed::DOUBLE, w31 := w31::DOUBLE, w32 := w32::DOUBLE) AS v,
         row_number() OVER (PARTITION BY unit_id, time_in_cycles ORDER BY change_seq) AS rn
  FROM (SELECT DISTINCT * FROM reading_changes WHERE committed_at < TIMESTAMP '2024-01-01 00:00:00') d
),
sb AS (
  SELECT DISTINCT unit_id, time_in_cycles, 0::BIGINT AS rn, false AS present, NULL::STRUCT(setting_1 DOUBLE, setting_2 DOUBLE, t24 DOUBLE, t30 DOUBLE, t50 DOUBLE, p30 DOUBLE, nf DOUBLE, nc DOUBLE, ps30 DOUBLE, phi DOUBLE, nrf DOUBLE, nrc DOUBLE, bpr DOUBLE, htbleed DOUBLE, w31 DOUBLE, w32 DOUBLE) AS v FROM ob
  UNION ALL
  SELECT s.unit_id, s.time_in_cycles, o.rn,
         CASE WHEN o.action = 'INSERT' THEN true WHEN o.action = 'DELETE' THEN false ELSE s.present END,
         CASE WHEN o.action = 'INSERT' AND NOT s.present THEN o.v WHEN o.action = 'UPDATE' AND s.present THEN o.v
              WHEN o.action = 'DELETE' THEN NULL ELSE s.v END
  FROM sb s JOIN ob o ON o.unit_id = s.unit_id AND o.time_in_cycles = s.time_in_cycles AND o.rn = s.rn + 1
),
a AS (SELECT unit_id, time_in_cycles, v.setting_1 AS setting_1, v.setting_2 AS setting_2, v.t24 AS t24, v.t30 AS t30, v.t50 AS t50, v.p30 AS p30, v.nf AS nf, v.nc AS nc, v.ps30 AS ps30, v.phi AS phi, v.nrf AS nrf, v.nrc AS nrc, v.bpr AS bpr, v.htbleed AS htbleed, v.w31 AS w31, v.w32 AS w32 FROM (SELECT *, max(rn) OVER (PARTITION BY unit_id, time_in_cycles) AS mx FROM s) f WHERE rn = mx AND present), b AS (SELECT unit_id, time_in_cycles, v.setting_1 AS setting_1, v.setting_2 AS setting_2, v.t24 AS t24, v.t30 AS t30, v.t50 AS t50, v.p30 AS p30, v.nf AS nf, v.nc AS nc, v.ps30 AS ps30, v.phi AS phi, v.nrf AS nrf, v.nrc AS nrc, v.bpr AS bpr, v.htbleed AS htbleed, v.w31 AS w31, v.w32 AS w32 FROM (SELECT *, max(rn) OVER (PARTITION BY unit_id, time_in_cycles) AS mx FROM sb) f WHERE rn = mx AND present)
SELECT coalesce(a.unit_id, b.unit_id) AS unit_id, coalesce(a.time_in_cycles, b.time_in_cycles) AS time_in_cycles,
       CASE WHEN a.unit_id IS NULL THEN b.setting_1 ELSE a.setting_1 END AS setting_1, CASE WHEN a.unit_id IS NULL THEN b.setting_2 ELSE a.setting_2 END AS setting_2, CASE WHEN a.unit_id IS NULL THEN b.t24 ELSE a.t24 END AS t24, CASE WHEN a.unit_id IS NULL THEN b.t30 ELSE a.t30 END AS t30, CASE WHEN a.unit_id IS NULL THEN b.t50 ELSE a.t50 END AS t50, CASE WHEN a.unit_id IS NULL THEN b.p30 ELSE a.p30 END AS p30, CASE WHEN a.unit_id IS NULL THEN b.nf ELSE a.nf END AS nf, CASE WHEN a.unit_id IS NULL THEN b.nc ELSE a.nc END AS nc, CASE WHEN a.unit_id IS NULL THEN b.ps30 ELSE a.ps30 END AS ps30, CASE WHEN a.unit_id IS NULL THEN b.phi ELSE a.phi END AS phi, CASE WHEN a.unit_id IS NULL THEN b.nrf ELSE a.nrf END AS nrf, CASE WHEN a.unit_id IS NULL THEN b.nrc ELSE a.nrc END AS nrc, CASE WHEN a.unit_id IS NULL THEN b.bpr ELSE a.bpr END AS bpr, CASE WHEN a.unit_id IS NULL THEN b.htbleed ELSE a.htbleed END AS htbleed, CASE WHEN a.unit_id IS NULL THEN b.w31 ELSE a.w31 END AS w31, CASE WHEN a.unit_id IS NULL THEN b.w32 ELSE a.w32 END AS w32,
       CASE WHEN b.unit_id IS NULL THEN 'INSERT' WHEN a.unit_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS _action
FROM a FULL OUTER JOIN b ON a.unit_id = b.unit_id AND a.time_in_cycles = b.time_in_cycles
WHERE a.unit_id IS NULL OR b.unit_id IS NULL OR NOT ((b.setting_1 IS NOT DISTINCT FROM a.setting_1) AND (b.setting_2 IS NOT DISTINCT FROM a.setting_2) AND (b.t24 IS NOT DISTINCT FROM a.t24) AND (b.t30 IS NOT DISTINCT FROM a.t30) AND (b.t50 IS NOT DISTINCT FROM a.t50) AND (b.p30 IS NOT DISTINCT FROM a.p30) AND (b.nf IS NOT DISTINCT FROM a.nf) AND (b.nc IS NOT DISTINCT FROM a.nc) AND (b.ps30 IS NOT DISTINCT FROM a.ps30) AND (b.phi IS NOT DISTINCT FROM a.phi) AND (b.nrf IS NOT DISTINCT FROM a.nrf) AND (b.nrc IS NOT DISTINCT FROM a.nrc) AND (b.bpr IS NOT DISTINCT FROM a.bpr) AND (b.htbleed IS NOT DISTINCT FROM a.htbleed) AND (b.w31 IS NOT DISTINCT FROM a.w31) AND (b.w32 IS NOT DISTINCT FROM a.w32))
