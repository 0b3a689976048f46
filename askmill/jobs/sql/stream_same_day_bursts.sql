SELECT * FROM same_day_bursts
