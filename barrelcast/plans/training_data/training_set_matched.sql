-- uses: training_set
SELECT * FROM training_set WHERE transaction_date IS NOT NULL
