from tillcast import cli
from tillcast.llm import jobs

cli.main(parser=cli.build_parser(cli.find_module_jobs(jobs), "python -m tillcast.llm"))
