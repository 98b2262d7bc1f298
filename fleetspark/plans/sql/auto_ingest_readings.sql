-- Every staged reading in the 18 landing columns.
SELECT unit_id, time_in_cycles, setting_1, setting_2, t24, t30, t50, p30, nf, nc, ps30, phi, nrf, nrc, bpr, htbleed, w31, w32 FROM sensor_readings
