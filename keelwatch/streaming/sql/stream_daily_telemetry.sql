FROM {{daily_means}}
