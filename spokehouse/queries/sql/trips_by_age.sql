SELECT * FROM ${breakdown(age_range, age_range)}
