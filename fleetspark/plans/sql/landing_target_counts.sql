-- Rows of the landing table and keys of the merged target.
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
)
SELECT 'landing' AS table_name, (SELECT count(*) FROM sensor_readings) AS total_count
UNION ALL
SELECT 'target', (SELECT count(*) FROM (SELECT unit_id, time_in_cycles, v.setting_1 AS setting_1, v.setting_2 AS setting_2, v.t24 AS t24, v.t30 AS t30, v.t50 AS t50, v.p30 AS p30, v.nf AS nf, v.nc AS nc, v.ps30 AS ps30, v.phi AS phi, v.nrf AS nrf, v.nrc AS nrc, v.bpr AS bpr, v.htbleed AS htbleed, v.w31 AS w31, v.w32 AS w32 FROM (SELECT *, max(rn) OVER (PARTITION BY unit_id, time_in_cycles) AS mx FROM s) f WHERE rn = mx AND present) t)
