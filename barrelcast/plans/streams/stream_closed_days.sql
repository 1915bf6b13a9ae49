-- uses: counted_on_time as demand_transactions, stream_daily_totals
SELECT * FROM stream_daily_totals
