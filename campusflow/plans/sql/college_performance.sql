SELECT * FROM performance_t
