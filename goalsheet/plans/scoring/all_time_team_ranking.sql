SELECT team_id, team AS team_long_name, total_goal, place AS rank FROM all_time_chart
