-- Column pairs with absolute correlation above 0.85.
WITH l AS (SELECT r.*, m.last_cycle - r.time_in_cycles AS rul FROM sensor_readings r JOIN (SELECT unit_id, max(time_in_cycles) AS last_cycle FROM sensor_readings GROUP BY unit_id) m USING (unit_id)), m AS (
SELECT 'unit_id' AS col_a, 'time_in_cycles' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'setting_1' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'setting_2' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 't24' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 't30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 't50' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'p30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'nf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'unit_id' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'setting_1' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'setting_2' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 't24' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 't30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 't50' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'p30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'nf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'time_in_cycles' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'setting_2' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 't24' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 't30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 't50' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'p30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'nf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_1' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 't24' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 't30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 't50' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'p30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'nf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'setting_2' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 't30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 't50' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'p30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'nf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't24' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 't50' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'p30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'nf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't30' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'p30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'nf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 't50' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'nf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'p30' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'nc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nf' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'ps30' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nc' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'ps30' AS col_a, 'phi' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'ps30' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'ps30' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'ps30' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'ps30' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'ps30' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'ps30' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'ps30' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'phi' AS col_a, 'nrf' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'phi' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'phi' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'phi' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'phi' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'phi' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'phi' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrf' AS col_a, 'nrc' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrf' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrf' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrf' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrf' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrf' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrc' AS col_a, 'bpr' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrc' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrc' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrc' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'nrc' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'bpr' AS col_a, 'htbleed' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'bpr' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'bpr' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'bpr' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'htbleed' AS col_a, 'w31' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'htbleed' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'htbleed' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'w31' AS col_a, 'w32' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'w31' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
UNION ALL
SELECT 'w32' AS col_a, 'rul' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) >= 2 AND var_samp(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 AND var_samp(CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) > 0 THEN corr(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END, CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END) FILTER (WHERE CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END IS NOT NULL AND CASE WHEN NOT isnan(rul::DOUBLE) THEN rul::DOUBLE END IS NOT NULL) END AS r FROM l
)
SELECT col_a, col_b, r FROM m WHERE abs(r) > 0.85
