SELECT id, first_value(id) OVER fixture AS first_id,
       home_team_goal IS NOT DISTINCT FROM first_value(home_team_goal) OVER fixture
           AND away_team_goal IS NOT DISTINCT FROM first_value(away_team_goal) OVER fixture
           AS same_score
FROM unique_matches
WHERE date IS NOT NULL AND home_team_api_id IS NOT NULL AND away_team_api_id IS NOT NULL
WINDOW fixture AS (PARTITION BY date::DATE, home_team_api_id, away_team_api_id ORDER BY id)
QUALIFY id <> first_id
