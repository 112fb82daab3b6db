-- uses: performance_monitor
SELECT * FROM performance_monitor
