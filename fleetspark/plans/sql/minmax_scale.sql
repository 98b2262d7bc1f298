-- In-service features min-max scaled with run-to-failure minima and maxima.
WITH s AS (SELECT avg(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) AS m_time_in_cycles, stddev_pop(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) AS s_time_in_cycles, min(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) AS lo_time_in_cycles, max(CASE WHEN NOT isnan(time_in_cycles::DOUBLE) THEN time_in_cycles::DOUBLE END) AS hi_time_in_cycles, avg(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) AS m_setting_1, stddev_pop(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) AS s_setting_1, min(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) AS lo_setting_1, max(CASE WHEN NOT isnan(setting_1::DOUBLE) THEN setting_1::DOUBLE END) AS hi_setting_1, avg(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) AS m_setting_2, stddev_pop(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) AS s_setting_2, min(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) AS lo_setting_2, max(CASE WHEN NOT isnan(setting_2::DOUBLE) THEN setting_2::DOUBLE END) AS hi_setting_2, avg(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) AS m_t24, stddev_pop(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) AS s_t24, min(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) AS lo_t24, max(CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END) AS hi_t24, avg(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) AS m_t30, stddev_pop(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) AS s_t30, min(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) AS lo_t30, max(CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END) AS hi_t30, avg(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) AS m_t50, stddev_pop(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) AS s_t50, min(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) AS lo_t50, max(CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END) AS hi_t50, avg(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) AS m_p30, stddev_pop(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) AS s_p30, min(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) AS lo_p30, max(CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END) AS hi_p30, avg(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) AS m_nf, stddev_pop(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) AS s_nf, min(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) AS lo_nf, max(CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END) AS hi_nf, avg(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) AS m_nc, stddev_pop(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) AS s_nc, min(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) AS lo_nc, max(CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END) AS hi_nc, avg(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) AS m_ps30, stddev_pop(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) AS s_ps30, min(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) AS lo_ps30, max(CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END) AS hi_ps30, avg(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) AS m_phi, stddev_pop(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) AS s_phi, min(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) AS lo_phi, max(CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END) AS hi_phi, avg(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) AS m_nrf, stddev_pop(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) AS s_nrf, min(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) AS lo_nrf, max(CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END) AS hi_nrf, avg(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) AS m_nrc, stddev_pop(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) AS s_nrc, min(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) AS lo_nrc, max(CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END) AS hi_nrc, avg(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) AS m_bpr, stddev_pop(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) AS s_bpr, min(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) AS lo_bpr, max(CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END) AS hi_bpr, avg(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) AS m_htbleed, stddev_pop(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) AS s_htbleed, min(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) AS lo_htbleed, max(CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END) AS hi_htbleed, avg(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) AS m_w31, stddev_pop(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) AS s_w31, min(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) AS lo_w31, max(CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END) AS hi_w31, avg(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) AS m_w32, stddev_pop(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) AS s_w32, min(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) AS lo_w32, max(CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END) AS hi_w32 FROM sensor_readings)
SELECT o.unit_id, CASE WHEN o.time_in_cycles IS NULL THEN NULL WHEN isnan(o.time_in_cycles::DOUBLE) THEN o.time_in_cycles::DOUBLE WHEN s.hi_time_in_cycles = s.lo_time_in_cycles THEN 0.0 ELSE (o.time_in_cycles - s.lo_time_in_cycles) / (s.hi_time_in_cycles - s.lo_time_in_cycles) END AS time_in_cycles, CASE WHEN o.setting_1 IS NULL THEN NULL WHEN isnan(o.setting_1::DOUBLE) THEN o.setting_1::DOUBLE WHEN s.hi_setting_1 = s.lo_setting_1 THEN 0.0 ELSE (o.setting_1 - s.lo_setting_1) / (s.hi_setting_1 - s.lo_setting_1) END AS setting_1, CASE WHEN o.setting_2 IS NULL THEN NULL WHEN isnan(o.setting_2::DOUBLE) THEN o.setting_2::DOUBLE WHEN s.hi_setting_2 = s.lo_setting_2 THEN 0.0 ELSE (o.setting_2 - s.lo_setting_2) / (s.hi_setting_2 - s.lo_setting_2) END AS setting_2, CASE WHEN o.t24 IS NULL THEN NULL WHEN isnan(o.t24::DOUBLE) THEN o.t24::DOUBLE WHEN s.hi_t24 = s.lo_t24 THEN 0.0 ELSE (o.t24 - s.lo_t24) / (s.hi_t24 - s.lo_t24) END AS t24, CASE WHEN o.t30 IS NULL THEN NULL WHEN isnan(o.t30::DOUBLE) THEN o.t30::DOUBLE WHEN s.hi_t30 = s.lo_t30 THEN 0.0 ELSE (o.t30 - s.lo_t30) / (s.hi_t30 - s.lo_t30) END AS t30, CASE WHEN o.t50 IS NULL THEN NULL WHEN isnan(o.t50::DOUBLE) THEN o.t50::DOUBLE WHEN s.hi_t50 = s.lo_t50 THEN 0.0 ELSE (o.t50 - s.lo_t50) / (s.hi_t50 - s.lo_t50) END AS t50, CASE WHEN o.p30 IS NULL THEN NULL WHEN isnan(o.p30::DOUBLE) THEN o.p30::DOUBLE WHEN s.hi_p30 = s.lo_p30 THEN 0.0 ELSE (o.p30 - s.lo_p30) / (s.hi_p30 - s.lo_p30) END AS p30, CASE WHEN o.nf IS NULL THEN NULL WHEN isnan(o.nf::DOUBLE) THEN o.nf::DOUBLE WHEN s.hi_nf = s.lo_nf THEN 0.0 ELSE (o.nf - s.lo_nf) / (s.hi_nf - s.lo_nf) END AS nf, CASE WHEN o.nc IS NULL THEN NULL WHEN isnan(o.nc::DOUBLE) THEN o.nc::DOUBLE WHEN s.hi_nc = s.lo_nc THEN 0.0 ELSE (o.nc - s.lo_nc) / (s.hi_nc - s.lo_nc) END AS nc, CASE WHEN o.ps30 IS NULL THEN NULL WHEN isnan(o.ps30::DOUBLE) THEN o.ps30::DOUBLE WHEN s.hi_ps30 = s.lo_ps30 THEN 0.0 ELSE (o.ps30 - s.lo_ps30) / (s.hi_ps30 - s.lo_ps30) END AS ps30, CASE WHEN o.phi IS NULL THEN NULL WHEN isnan(o.phi::DOUBLE) THEN o.phi::DOUBLE WHEN s.hi_phi = s.lo_phi THEN 0.0 ELSE (o.phi - s.lo_phi) / (s.hi_phi - s.lo_phi) END AS phi, CASE WHEN o.nrf IS NULL THEN NULL WHEN isnan(o.nrf::DOUBLE) THEN o.nrf::DOUBLE WHEN s.hi_nrf = s.lo_nrf THEN 0.0 ELSE (o.nrf - s.lo_nrf) / (s.hi_nrf - s.lo_nrf) END AS nrf, CASE WHEN o.nrc IS NULL THEN NULL WHEN isnan(o.nrc::DOUBLE) THEN o.nrc::DOUBLE WHEN s.hi_nrc = s.lo_nrc THEN 0.0 ELSE (o.nrc - s.lo_nrc) / (s.hi_nrc - s.lo_nrc) END AS nrc, CASE WHEN o.bpr IS NULL THEN NULL WHEN isnan(o.bpr::DOUBLE) THEN o.bpr::DOUBLE WHEN s.hi_bpr = s.lo_bpr THEN 0.0 ELSE (o.bpr - s.lo_bpr) / (s.hi_bpr - s.lo_bpr) END AS bpr, CASE WHEN o.htbleed IS NULL THEN NULL WHEN isnan(o.htbleed::DOUBLE) THEN o.htbleed::DOUBLE WHEN s.hi_htbleed = s.lo_htbleed THEN 0.0 ELSE (o.htbleed - s.lo_htbleed) / (s.hi_htbleed - s.lo_htbleed) END AS htbleed, CASE WHEN o.w31 IS NULL THEN NULL WHEN isnan(o.w31::DOUBLE) THEN o.w31::DOUBLE WHEN s.hi_w31 = s.lo_w31 THEN 0.0 ELSE (o.w31 - s.lo_w31) / (s.hi_w31 - s.lo_w31) END AS w31, CASE WHEN o.w32 IS NULL THEN NULL WHEN isnan(o.w32::DOUBLE) THEN o.w32::DOUBLE WHEN s.hi_w32 = s.lo_w32 THEN 0.0 ELSE (o.w32 - s.lo_w32) / (s.hi_w32 - s.lo_w32) END AS w32 FROM sensor_readings_open o, s
