-- Distinct non-missing values per column.
SELECT 'unit_id' AS column_name, count(DISTINCT CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(unit_id::DOUBLE) THEN unit_id::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'time_in_cycles' AS column_name, count(DISTINCT CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'setting_1' AS column_name, count(DISTINCT CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'setting_2' AS column_name, count(DISTINCT CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'setting_3' AS column_name, count(DISTINCT CASE WHEN NOT isnan(setting_3::DOUBLE) THEN setting_3::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(setting_3::DOUBLE) THEN setting_3::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 't2' AS column_name, count(DISTINCT CASE WHEN NOT isnan(t2::DOUBLE) THEN t2::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(t2::DOUBLE) THEN t2::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 't24' AS column_name, count(DISTINCT CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 't30' AS column_name, count(DISTINCT CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 't50' AS column_name, count(DISTINCT CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'p2' AS column_name, count(DISTINCT CASE WHEN NOT isnan(p2::DOUBLE) THEN p2::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(p2::DOUBLE) THEN p2::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'p15' AS column_name, count(DISTINCT CASE WHEN NOT isnan(p15::DOUBLE) THEN p15::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(p15::DOUBLE) THEN p15::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'p30' AS column_name, count(DISTINCT CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'nf' AS column_name, count(DISTINCT CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'nc' AS column_name, count(DISTINCT CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'epr' AS column_name, count(DISTINCT CASE WHEN NOT isnan(epr::DOUBLE) THEN epr::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(epr::DOUBLE) THEN epr::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'ps30' AS column_name, count(DISTINCT CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'phi' AS column_name, count(DISTINCT CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'nrf' AS column_name, count(DISTINCT CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'nrc' AS column_name, count(DISTINCT CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'bpr' AS column_name, count(DISTINCT CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'farb' AS column_name, count(DISTINCT CASE WHEN NOT isnan(farb::DOUBLE) THEN farb::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(farb::DOUBLE) THEN farb::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'htbleed' AS column_name, count(DISTINCT CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'nf_dmd' AS column_name, count(DISTINCT CASE WHEN NOT isnan(nf_dmd::DOUBLE) THEN nf_dmd::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(nf_dmd::DOUBLE) THEN nf_dmd::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'pcrfr_dmd' AS column_name, count(DISTINCT CASE WHEN NOT isnan(pcrfr_dmd::DOUBLE) THEN pcrfr_dmd::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(pcrfr_dmd::DOUBLE) THEN pcrfr_dmd::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'w31' AS column_name, count(DISTINCT CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) = 1 AS is_constant FROM sensor_readings
UNION ALL
SELECT 'w32' AS column_name, count(DISTINCT CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) AS distinct_count, count(DISTINCT CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) = 1 AS is_constant FROM sensor_readings
