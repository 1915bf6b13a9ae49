-- uses: time_split
SELECT names.split_name,
       count(time_split.split_name) AS records, count(total_demand) AS labelled_records,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (VALUES ('training'), ('validation'), ('testing'), ('total')) AS names(split_name)
LEFT JOIN time_split ON names.split_name IN (time_split.split_name, 'total')
GROUP BY names.split_name
