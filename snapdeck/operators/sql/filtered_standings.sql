SELECT * FROM standings_fact
