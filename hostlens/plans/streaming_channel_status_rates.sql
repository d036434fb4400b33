-- The stream's final result equals the batch status rates over current order versions.
{{channel_status_rates}}
