-- Every 60th reading in full key order.
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY unit_id ASC NULLS FIRST, time_in_cycles ASC NULLS FIRST, setting_1 ASC NULLS FIRST, setting_2 ASC NULLS FIRST, setting_3 ASC NULLS FIRST, t2 ASC NULLS FIRST, t24 ASC NULLS FIRST, t30 ASC NULLS FIRST, t50 ASC NULLS FIRST, p2 ASC NULLS FIRST, p15 ASC NULLS FIRST, p30 ASC NULLS FIRST, nf ASC NULLS FIRST, nc ASC NULLS FIRST, epr ASC NULLS FIRST, ps30 ASC NULLS FIRST, phi ASC NULLS FIRST, nrf ASC NULLS FIRST, nrc ASC NULLS FIRST, bpr ASC NULLS FIRST, farb ASC NULLS FIRST, htbleed ASC NULLS FIRST, nf_dmd ASC NULLS FIRST, pcrfr_dmd ASC NULLS FIRST, w31 ASC NULLS FIRST, w32 ASC NULLS FIRST) - 1 AS position FROM sensor_readings) x
WHERE position % 60 = 0
