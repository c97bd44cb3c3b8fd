SELECT * FROM window_averages
