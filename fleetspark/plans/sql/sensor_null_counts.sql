-- Missing (null or NaN) values per reading column.
SELECT 'unit_id' AS column_name, count(*) FILTER (WHERE unit_id IS NULL OR isnan(unit_id::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'time_in_cycles' AS column_name, count(*) FILTER (WHERE time_in_cycles IS NULL OR isnan(time_in_cycles::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'setting_1' AS column_name, count(*) FILTER (WHERE setting_1 IS NULL OR isnan(setting_1::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'setting_2' AS column_name, count(*) FILTER (WHERE setting_2 IS NULL OR isnan(setting_2::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'setting_3' AS column_name, count(*) FILTER (WHERE setting_3 IS NULL OR isnan(setting_3::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 't2' AS column_name, count(*) FILTER (WHERE t2 IS NULL OR isnan(t2::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 't24' AS column_name, count(*) FILTER (WHERE t24 IS NULL OR isnan(t24::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 't30' AS column_name, count(*) FILTER (WHERE t30 IS NULL OR isnan(t30::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 't50' AS column_name, count(*) FILTER (WHERE t50 IS NULL OR isnan(t50::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'p2' AS column_name, count(*) FILTER (WHERE p2 IS NULL OR isnan(p2::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'p15' AS column_name, count(*) FILTER (WHERE p15 IS NULL OR isnan(p15::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'p30' AS column_name, count(*) FILTER (WHERE p30 IS NULL OR isnan(p30::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'nf' AS column_name, count(*) FILTER (WHERE nf IS NULL OR isnan(nf::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'nc' AS column_name, count(*) FILTER (WHERE nc IS NULL OR isnan(nc::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'epr' AS column_name, count(*) FILTER (WHERE epr IS NULL OR isnan(epr::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'ps30' AS column_name, count(*) FILTER (WHERE ps30 IS NULL OR isnan(ps30::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'phi' AS column_name, count(*) FILTER (WHERE phi IS NULL OR isnan(phi::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'nrf' AS column_name, count(*) FILTER (WHERE nrf IS NULL OR isnan(nrf::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'nrc' AS column_name, count(*) FILTER (WHERE nrc IS NULL OR isnan(nrc::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'bpr' AS column_name, count(*) FILTER (WHERE bpr IS NULL OR isnan(bpr::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'farb' AS column_name, count(*) FILTER (WHERE farb IS NULL OR isnan(farb::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'htbleed' AS column_name, count(*) FILTER (WHERE htbleed IS NULL OR isnan(htbleed::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'nf_dmd' AS column_name, count(*) FILTER (WHERE nf_dmd IS NULL OR isnan(nf_dmd::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'pcrfr_dmd' AS column_name, count(*) FILTER (WHERE pcrfr_dmd IS NULL OR isnan(pcrfr_dmd::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'w31' AS column_name, count(*) FILTER (WHERE w31 IS NULL OR isnan(w31::DOUBLE)) AS missing_count FROM sensor_readings
UNION ALL
SELECT 'w32' AS column_name, count(*) FILTER (WHERE w32 IS NULL OR isnan(w32::DOUBLE)) AS missing_count FROM sensor_readings
