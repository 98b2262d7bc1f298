-- Missing and distinct counts of both reading tables per column.
SELECT 'unit_id' AS column_name, (SELECT count(*) FILTER (WHERE unit_id IS NULL OR isnan(unit_id::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE unit_id IS NULL OR isnan(unit_id::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'time_in_cycles' AS column_name, (SELECT count(*) FILTER (WHERE time_in_cycles IS NULL OR isnan(time_in_cycles::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE time_in_cycles IS NULL OR isnan(time_in_cycles::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'setting_1' AS column_name, (SELECT count(*) FILTER (WHERE setting_1 IS NULL OR isnan(setting_1::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE setting_1 IS NULL OR isnan(setting_1::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'setting_2' AS column_name, (SELECT count(*) FILTER (WHERE setting_2 IS NULL OR isnan(setting_2::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE setting_2 IS NULL OR isnan(setting_2::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'setting_3' AS column_name, (SELECT count(*) FILTER (WHERE setting_3 IS NULL OR isnan(setting_3::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE setting_3 IS NULL OR isnan(setting_3::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(setting_3::DOUBLE) THEN setting_3::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(setting_3::DOUBLE) THEN setting_3::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 't2' AS column_name, (SELECT count(*) FILTER (WHERE t2 IS NULL OR isnan(t2::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE t2 IS NULL OR isnan(t2::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(t2::DOUBLE) THEN t2::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(t2::DOUBLE) THEN t2::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 't24' AS column_name, (SELECT count(*) FILTER (WHERE t24 IS NULL OR isnan(t24::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE t24 IS NULL OR isnan(t24::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 't30' AS column_name, (SELECT count(*) FILTER (WHERE t30 IS NULL OR isnan(t30::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE t30 IS NULL OR isnan(t30::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 't50' AS column_name, (SELECT count(*) FILTER (WHERE t50 IS NULL OR isnan(t50::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE t50 IS NULL OR isnan(t50::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'p2' AS column_name, (SELECT count(*) FILTER (WHERE p2 IS NULL OR isnan(p2::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE p2 IS NULL OR isnan(p2::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(p2::DOUBLE) THEN p2::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(p2::DOUBLE) THEN p2::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'p15' AS column_name, (SELECT count(*) FILTER (WHERE p15 IS NULL OR isnan(p15::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE p15 IS NULL OR isnan(p15::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(p15::DOUBLE) THEN p15::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(p15::DOUBLE) THEN p15::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'p30' AS column_name, (SELECT count(*) FILTER (WHERE p30 IS NULL OR isnan(p30::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE p30 IS NULL OR isnan(p30::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'nf' AS column_name, (SELECT count(*) FILTER (WHERE nf IS NULL OR isnan(nf::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE nf IS NULL OR isnan(nf::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'nc' AS column_name, (SELECT count(*) FILTER (WHERE nc IS NULL OR isnan(nc::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE nc IS NULL OR isnan(nc::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'epr' AS column_name, (SELECT count(*) FILTER (WHERE epr IS NULL OR isnan(epr::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE epr IS NULL OR isnan(epr::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(epr::DOUBLE) THEN epr::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(epr::DOUBLE) THEN epr::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'ps30' AS column_name, (SELECT count(*) FILTER (WHERE ps30 IS NULL OR isnan(ps30::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE ps30 IS NULL OR isnan(ps30::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'phi' AS column_name, (SELECT count(*) FILTER (WHERE phi IS NULL OR isnan(phi::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE phi IS NULL OR isnan(phi::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'nrf' AS column_name, (SELECT count(*) FILTER (WHERE nrf IS NULL OR isnan(nrf::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE nrf IS NULL OR isnan(nrf::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'nrc' AS column_name, (SELECT count(*) FILTER (WHERE nrc IS NULL OR isnan(nrc::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE nrc IS NULL OR isnan(nrc::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'bpr' AS column_name, (SELECT count(*) FILTER (WHERE bpr IS NULL OR isnan(bpr::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE bpr IS NULL OR isnan(bpr::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'farb' AS column_name, (SELECT count(*) FILTER (WHERE farb IS NULL OR isnan(farb::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE farb IS NULL OR isnan(farb::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(farb::DOUBLE) THEN farb::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(farb::DOUBLE) THEN farb::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'htbleed' AS column_name, (SELECT count(*) FILTER (WHERE htbleed IS NULL OR isnan(htbleed::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE htbleed IS NULL OR isnan(htbleed::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'nf_dmd' AS column_name, (SELECT count(*) FILTER (WHERE nf_dmd IS NULL OR isnan(nf_dmd::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE nf_dmd IS NULL OR isnan(nf_dmd::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(nf_dmd::DOUBLE) THEN nf_dmd::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(nf_dmd::DOUBLE) THEN nf_dmd::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'pcrfr_dmd' AS column_name, (SELECT count(*) FILTER (WHERE pcrfr_dmd IS NULL OR isnan(pcrfr_dmd::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE pcrfr_dmd IS NULL OR isnan(pcrfr_dmd::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(pcrfr_dmd::DOUBLE) THEN pcrfr_dmd::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(pcrfr_dmd::DOUBLE) THEN pcrfr_dmd::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'w31' AS column_name, (SELECT count(*) FILTER (WHERE w31 IS NULL OR isnan(w31::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE w31 IS NULL OR isnan(w31::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) FROM sensor_readings_open) AS test_distinct
UNION ALL
SELECT 'w32' AS column_name, (SELECT count(*) FILTER (WHERE w32 IS NULL OR isnan(w32::DOUBLE)) FROM sensor_readings) AS train_missing, (SELECT count(*) FILTER (WHERE w32 IS NULL OR isnan(w32::DOUBLE)) FROM sensor_readings_open) AS test_missing, (SELECT count(DISTINCT CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FROM sensor_readings) AS train_distinct, (SELECT count(DISTINCT CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) FROM sensor_readings_open) AS test_distinct
