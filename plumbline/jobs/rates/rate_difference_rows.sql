SELECT * FROM {{rate_differences}}
