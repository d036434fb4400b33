-- The stream's final result equals the batch daily channel totals over current order versions.
{{daily_channel_gmv}}
